-- The four feeds as one relation tagged with their kind.
SELECT 'sent' AS feed, * FROM email_sent_events
UNION ALL SELECT 'open' AS feed, * FROM email_open_events
UNION ALL SELECT 'click' AS feed, * FROM email_click_events
UNION ALL SELECT 'unsubscribe' AS feed, * FROM email_unsubscribe_events
