-- The stored hours with the log's clean trips merged in.
WITH trips AS ${clean_messages}, contributions AS (
    SELECT *, true AS is_new FROM ${trip_contributions} UNION ALL SELECT *, false FROM ${stored_contributions}
), outcomes AS (
    SELECT grp.pickup_date, grp.pickup_hour,
           CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS outcome
    FROM contributions
    GROUP BY ALL
)
FROM ${weighted_measures} JOIN outcomes USING (pickup_date, pickup_hour)
