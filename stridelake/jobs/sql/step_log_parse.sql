SELECT DISTINCT * FROM {step_lines}
