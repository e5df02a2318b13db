-- The user dimensions job returns the keyed users.
SELECT * FROM {{keyed_users}} AS k
