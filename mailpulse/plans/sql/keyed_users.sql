-- User rows with geography looked up by state, device by type and identity by name.
SELECT u.*, g."user", d.device_key, i.user_details_key
FROM user_details u
JOIN {{geography_dimension}} AS g ON u.user_state = g.user_state
JOIN {{device_dimension}} AS d ON u.user_device_type = d.device_type
JOIN {{identity_dimension}} AS i ON u.user_name = i.user_name
