-- uses: open_requests
SELECT request_id, alert_id, raised_at::TIMESTAMP AS raised_at, j ->> 'ROName' AS device_name,
       j ->> 'EvtDateTime' AS event_time, j ->> 'DriverId' AS driver_id,
       (j ->> 'GPSLatitude')::DOUBLE AS latitude, (j ->> 'GPSLongitude')::DOUBLE AS longitude,
       j ->> 'AlertUserLabel' AS label, j ->> 'AlertType' AS alert_type,
       (j ->> 'AlertLevel')::INT AS alert_level, j ->> 'ThresholdLabel' AS threshold_label,
       (j ->> 'ThresholdValue')::DOUBLE AS threshold_value, j ->> 'ThresholdUnit' AS threshold_unit,
       j ->> 'ThresholdOperator' AS threshold_operator,
       from_json(j -> 'vehicleExternalIdList', '[{"id": "VARCHAR", "name": "VARCHAR"}]')
           AS external_ids,
       [{channel: e ->> 'Channel', recipient: e ->> 'Recipient'}
        FOR e IN from_json(j -> 'NotificationList', '["JSON"]')] AS notifications,
       [{label: e ->> 'Label', 'value': (e ->> 'Value')::DOUBLE}
        FOR e IN from_json(j -> 'RaisedValueList', '["JSON"]')] AS raised_values,
       [{id: e ->> 'WSNVIDId', tag: e ->> 'WSNVIDTag'}
        FOR e IN from_json(j -> 'WSNVIDList', '["JSON"]')] AS assets
FROM open_requests
JOIN (SELECT *, if(json_valid(alert_json), alert_json, NULL) AS j FROM raised_alerts) a
    USING (partner_id)
WHERE report_type = 'ALERT' AND json_type(j) = 'OBJECT'
  AND a.raised_at::TIMESTAMP > date_from AND a.raised_at::TIMESTAMP <= date_to
