-- Answers 'Yes' to the 2025 volunteer ask.
SELECT * FROM survey_responses WHERE question = '2025 Volunteer Ask' AND response = 'Yes'
