"""Job entry points: functions that take ``(spark, data_dir)`` and return the job's result.

These run on a data directory without any setup. Jobs that write tables get a new warehouse in the
shared scratch folder. For a persistent warehouse, use ``flightloom.plans`` or the command line.
"""
