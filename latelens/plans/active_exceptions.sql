-- over: exception_report
SELECT * FROM exception_report WHERE is_exception
