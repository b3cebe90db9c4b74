-- Both archive layouts under the names of the nine fields.
SELECT * EXCLUDE (source) FROM ${coordinate_layout_fields}
UNION ALL
SELECT * EXCLUDE (source) FROM ${zone_layout_fields}
