-- The mark of the delivery load.
-- uses load_marks
SELECT mark FROM load_marks WHERE workflow_key = 'load_deliveries'
