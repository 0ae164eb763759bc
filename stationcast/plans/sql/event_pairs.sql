-- Each member's event calls beside the label that came true.
-- uses: member_event_probabilities, daily_outcomes
SELECT m.*, actual::INT AS actual
FROM member_event_probabilities AS m JOIN daily_outcomes AS o ON (m.city, m.time, m.event) = (o.city, o.time, o.task)
