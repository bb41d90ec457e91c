-- One borough per location.
SELECT LocationID AS location_id, min(Borough) AS borough FROM zone_lookup GROUP BY 1
