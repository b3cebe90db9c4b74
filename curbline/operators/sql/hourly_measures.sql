-- The seven measures of "trips" per pickup date and hour.
WITH contributions AS ${trip_contributions}
FROM ${weighted_measures}
