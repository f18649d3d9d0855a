-- One row per candidate and rule of its table.
SELECT table_name, rule[1] AS rule_name, rule[2] AS severity, rule[3] IS NOT TRUE AS broken,
       record_key, source_file, load_day, accepted
FROM (SELECT *, unnest(rules) AS rule FROM checked_rows WHERE arrival = 1)
