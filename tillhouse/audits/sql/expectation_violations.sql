SELECT table_name, rule_name, record_key, severity, source_file, accepted AS published FROM rule_outcomes WHERE broken
