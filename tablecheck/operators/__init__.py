"""Table operators: rules, numbering, alert projection, counts, reports and merges."""
