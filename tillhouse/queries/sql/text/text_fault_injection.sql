SELECT id AS item, text AS title, fault_class, faulty_name FROM damaged_texts
