WITH registrations AS {{current_deliveries}}
SELECT * FROM {{sales}}
