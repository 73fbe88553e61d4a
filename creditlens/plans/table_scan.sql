-- The delivered application table as stored.
SELECT * FROM loan_applications
