-- The busy cells, each with the least busy cell that it can reach by steps to touching ones.
WITH RECURSIVE busy AS (
    SELECT floor(pickup[1] / 2000)::INT AS cell_x, floor(pickup[2] / 2000)::INT AS cell_y, count(*) AS pickups
    FROM ${usable_points}
    WHERE pickup IS NOT NULL
    GROUP BY cell_x, cell_y
    QUALIFY pickups >= 2 AND pickups * 2000 >= sum(pickups) OVER ()
), reached AS (
    SELECT cell_x, cell_y, [cell_x, cell_y] AS origin FROM busy
    UNION
    SELECT busy.cell_x, busy.cell_y, origin
    FROM reached JOIN busy ON abs(busy.cell_x - reached.cell_x) <= 1 AND abs(busy.cell_y - reached.cell_y) <= 1
)
SELECT cell_x, cell_y, pickups, origin[1] AS hotspot_x, origin[2] AS hotspot_y,
       count(*) OVER (PARTITION BY origin) AS hotspot_cells,
       (sum(pickups) OVER (PARTITION BY origin))::BIGINT AS hotspot_pickups
FROM busy JOIN (SELECT cell_x, cell_y, min(origin) AS origin FROM reached GROUP BY ALL) USING (cell_x, cell_y)
