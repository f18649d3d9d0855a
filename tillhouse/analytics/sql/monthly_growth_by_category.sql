WITH monthly AS (
    SELECT categoria, anio, mes, anio * 12 + mes AS serial, sum(monto_total) AS amount
    FROM catalogued_facts GROUP BY ALL
)
SELECT this.categoria, this.anio, this.mes, this.amount AS monto_total,
       m.amount AS monto_prev_month, y.amount AS monto_prev_year,
       this.amount::DOUBLE / nullif(m.amount, 0)::DOUBLE AS month_ratio,
       this.amount::DOUBLE / nullif(y.amount, 0)::DOUBLE AS year_ratio
FROM monthly this
LEFT JOIN monthly m ON m.categoria IS NOT DISTINCT FROM this.categoria AND m.serial = this.serial - 1
LEFT JOIN monthly y ON y.categoria IS NOT DISTINCT FROM this.categoria AND y.serial = this.serial - 12
