SELECT source_file, line_no, quarantine_reason FROM tagged WHERE quarantine_reason <> ''
