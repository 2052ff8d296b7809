"""Small hand-made inputs for unit tests. All ids, names and times are made up."""

GOLDEN_LINES = [
    '{"event_id":"e1","event_type":"session_start","test_id":"T1","student_id":"S1","session_id":"A","client_ts":"2025-09-01T10:00:00.900Z"}',
    '{"event_id":"e2","event_type":"page_view","test_id":"T1","student_id":"S1","session_id":"A","question_id":"Q1","client_ts":"2025-09-01T10:01:00","device":"tablet"}',
    '{"event_id":"e3","event_type":"answer_submit","test_id":"T1","student_id":"S1","session_id":"A","question_id":"Q1","answer":"B","is_correct_answer":false,"attempt_no":1,"client_ts":"2025-09-01T10:02:00"}',
    '{"event_id":"e3","event_type":"answer_submit","test_id":"T1","student_id":"S1","session_id":"A","question_id":"Q1","answer":"B","is_correct_answer":false,"attempt_no":1,"client_ts":"2025-09-01T10:02:00"}',
    '{"event_id":"e4","event_type":"answer_resubmit","test_id":"T1","student_id":"S1","session_id":"A","question_id":"Q1","answer":"A","is_correct_answer":true,"attempt_no":2,"client_ts":"2025-09-01T10:03:00"}',
    '{"event_id":"e5","event_type":"answer_submit","test_id":"T1","student_id":"S1","session_id":"A","question_id":"Q2","answer":"C","is_correct_answer":1,"attempt_no":1,"client_ts":"2025-09-01T10:33:00"}',
    '{"event_id":"e7","event_type":"session_end","test_id":"T1","student_id":"S1","session_id":"A","client_ts":"2025-09-01T10:35:00.100"}',
    '{"event_id":"e6","event_type":"test_submit","test_id":"T1","student_id":"S1","session_id":"A","client_ts":"2025-09-01 10:34:00"}',
    '{"event_id":"e8","event_type":"session_start","test_id":"T1","student_id":"S2","session_id":"B","client_ts":"2025-09-01T11:00:00"}',
    '{"event_id":"e9","event_type":"question_submit","test_id":"T1","student_id":"S2","session_id":"B","question_id":"Q1","client_ts":"2025-09-01T11:30:01"}',
    '{"event_id":"e3","event_type":"store_error","test_id":"T1","student_id":"S2","session_id":"B","question_id":"Q2","client_ts":"2025-09-01T11:31:00"}',
    '{"event_id":"e10","event_type":"page_view","test_id":"T1","student_id":"S3","session_id":"C","question_id":"Q3","client_ts":null}',
    '{"event_id":"e11","event_type":"page_view","test_id":"T1","student_id":"S4","question_id":"","client_ts":"2025-09-01T12:00:00"}',
    '{"event_id":"e12","event_type":"page_vi',
    '{"event_id":"e13","event_type":"page_view","test_id":"T1","student_id":"S5","session_id":"D"}',
    '{"event_id":"e14","event_type":"page_view","test_id":"T1","student_id":"S5","session_id":"D","client_ts":"yesterday"}',
    '[1,2]',
]
