-- uses: spend_transform, bookings_to_date
WITH observations AS (
    SELECT channel, spend / 1000 AS x, (isodow(date) >= 6)::INT AS w,
           (SELECT count(*) FROM bookings_to_date b
            WHERE b.channel = s.channel AND booking_date = date) AS y
    FROM spend_transform s
    WHERE channel IS NOT NULL AND date IS NOT NULL AND spend >= 0
), moments AS (
    SELECT channel, count(*) AS days, avg(x) AS mean_x, avg(w) AS mean_w, avg(y) AS mean_y,
           var_pop(x) AS xx, var_pop(w) AS ww, var_pop(y) AS yy,
           covar_pop(x, w) AS xw, covar_pop(x, y) AS xy, covar_pop(w, y) AS wy
    FROM observations
    GROUP BY channel
), solved AS (
    -- The normal equations, by Cramer's rule.
    SELECT *, xx * ww - xw * xw AS determinant,
           (xy * ww - wy * xw) / determinant AS slope, (wy * xx - xy * xw) / determinant AS weekend
    FROM moments
)
SELECT channel, days, mean_y - slope * mean_x - weekend * mean_w AS intercept,
       slope AS bookings_per_1000, weekend AS weekend_effect,
       (slope * xy + weekend * wy) / yy AS r_squared
FROM solved
WHERE days >= 30 AND yy > 0 AND determinant > 1e-12
