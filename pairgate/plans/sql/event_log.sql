SELECT * FROM decisions_log
