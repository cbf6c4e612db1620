import sys

from flightloom.cli import main

sys.exit(main())
