WITH disruption_alerts AS {{delivered_alerts}}
FROM {{flat_alerts}}
