WITH rated AS (
    SELECT aircraft_registration, month_id, (month_id || '-01')::DATE AS month_start,
        100 * pireps / cycles AS prrc
    FROM aircraft_months
    WHERE cycles > 0
)
SELECT this.aircraft_registration, this.month_id, this.prrc,
    count(past.prrc)::INT AS baseline_months,
    if(baseline_months >= 3, avg(past.prrc) + 2 * stddev_samp(past.prrc), NULL) AS alert_level,
    (this.prrc - alert_level > 0.000001) IS TRUE AS is_alert
FROM rated AS this
LEFT JOIN rated AS past ON past.aircraft_registration = this.aircraft_registration
    AND date_diff('month', past.month_start, this.month_start) BETWEEN 1 AND 6
GROUP BY 1, 2, 3
