SELECT unit_code, region, municipality, unit_name, line_no, claims FROM lookup
