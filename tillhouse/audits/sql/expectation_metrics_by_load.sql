SELECT table_name, rule_name, load_day, severity, count(*) AS checked, count(*) FILTER (broken) AS failed
FROM rule_outcomes JOIN entity_names USING (table_name)
GROUP BY ALL
