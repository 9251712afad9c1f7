-- Vincenty's inverse method (1975) for each distinct row of point_pairs(lat1, lon1, lat2, lon2).
WITH RECURSIVE iteration AS (
    SELECT DISTINCT lat1, lon1, lat2, lon2, 0 AS step, radians(lon2 - lon1) AS turn, 0e0 AS km FROM point_pairs
    UNION ALL
    SELECT lat1, lon1, lat2, lon2, step + 1,
           radians(lon2 - lon1) + (1 - c) * f * sin_a * (arc + c * sin_s * (cos_m + c * cos_s * (2 * cos_m ^ 2 - 1))),
           6378.137e0 * (1 - f) * a * (arc - b * sin_s * (cos_m + b / 4 * (
               cos_s * (2 * cos_m ^ 2 - 1) - b / 6 * cos_m * (4 * sin_s ^ 2 - 3) * (4 * cos_m ^ 2 - 3))))
    FROM (
        SELECT *, 1 / 298.257223563e0 AS f,
               atan((1 - f) * tan(radians(lat1))) AS u1,
               atan((1 - f) * tan(radians(lat2))) AS u2
        FROM iteration WHERE step < 7
    ),
    LATERAL (SELECT sqrt((cos(u2) * sin(turn)) ^ 2 + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(turn)) ^ 2) AS sin_s,
                    sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(turn) AS cos_s),
    LATERAL (SELECT atan2(sin_s, cos_s) AS arc, if(sin_s = 0, 0, cos(u1) * cos(u2) * sin(turn) / sin_s) AS sin_a),
    LATERAL (SELECT 1 - sin_a ^ 2 AS cos2_a, cos2_a * (1 / (1 - f) ^ 2 - 1) AS uu),
    LATERAL (SELECT cos_s - 2 * sin(u1) * sin(u2) / cos2_a AS cos_m,
                    f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a)) AS c,
                    1 + uu / 16384 * (4096 + uu * (uu * (320 - 175 * uu) - 768)) AS a,
                    uu / 1024 * (256 + uu * (uu * (74 - 47 * uu) - 128)) AS b)
)
SELECT lat1, lon1, lat2, lon2, km FROM iteration WHERE step = 7
