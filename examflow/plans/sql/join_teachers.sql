SELECT t.test_id, t.teacher_id, r.name AS teacher_name, r.department
FROM test_catalog t LEFT JOIN teacher_roster r ON r.teacher_id = t.teacher_id
