SELECT setor, kind, unit_code, unit, region, municipality, section, reason FROM workplaces
