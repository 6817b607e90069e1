-- All rows of the drifted tag in id order.
SELECT * FROM prediction_log WHERE traffic_batch = 'drifted' ORDER BY id
