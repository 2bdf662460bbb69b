-- over: exception_report
SELECT * FROM exception_report WHERE exception_priority IN ('P1', 'P2')
