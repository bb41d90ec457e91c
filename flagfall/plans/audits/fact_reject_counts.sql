SELECT ingestion_month, VendorID AS vendor_id, count(*) AS row_count,
       count(*) FILTER (contains(reasons, 'null_pickup')) AS null_pickup,
       count(*) FILTER (contains(reasons, 'null_dropoff')) AS null_dropoff,
       count(*) FILTER (contains(reasons, 'bad_distance')) AS bad_distance,
       count(*) FILTER (contains(reasons, 'bad_total')) AS bad_total,
       count(*) FILTER (contains(reasons, 'bad_order')) AS bad_order,
       count(*) FILTER (reasons <> '') AS rejected_rows
FROM judged GROUP BY ALL
