SELECT source_file, line_no, hub_id, partner_id FROM projected
