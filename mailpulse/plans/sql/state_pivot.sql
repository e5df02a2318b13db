-- State shares cross-tabbed into the 48 listed state labels.
SELECT campaign_id,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Illinois') AS BIGINT) AS Illinois,
       CAST(sum(state_share) FILTER (WHERE user_state = 'California') AS BIGINT) AS California,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Georgia') AS BIGINT) AS Georgia,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Arizona') AS BIGINT) AS Arizona,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Florida') AS BIGINT) AS Florida,
       CAST(sum(state_share) FILTER (WHERE user_state = 'West_Virginia') AS BIGINT) AS West_Virginia,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Texas') AS BIGINT) AS Texas,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Massachusetts') AS BIGINT) AS Massachusetts,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Wisconsin') AS BIGINT) AS Wisconsin,
       CAST(sum(state_share) FILTER (WHERE user_state = 'District_of_Columbia') AS BIGINT) AS District_of_Columbia,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Kentucky') AS BIGINT) AS Kentucky,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Missouri') AS BIGINT) AS Missouri,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Mississippi') AS BIGINT) AS Mississippi,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Alabama') AS BIGINT) AS Alabama,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Ohio') AS BIGINT) AS Ohio,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Michigan') AS BIGINT) AS Michigan,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Oklahoma') AS BIGINT) AS Oklahoma,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Virginia') AS BIGINT) AS Virginia,
       CAST(sum(state_share) FILTER (WHERE user_state = 'New_York') AS BIGINT) AS New_York,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Washington') AS BIGINT) AS Washington,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Colorado') AS BIGINT) AS Colorado,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Pennsylvania') AS BIGINT) AS Pennsylvania,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Indiana') AS BIGINT) AS Indiana,
       CAST(sum(state_share) FILTER (WHERE user_state = 'North_Carolina') AS BIGINT) AS North_Carolina,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Minnesota') AS BIGINT) AS Minnesota,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Tennessee') AS BIGINT) AS Tennessee,
       CAST(sum(state_share) FILTER (WHERE user_state = 'New_Jersey') AS BIGINT) AS New_Jersey,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Idaho') AS BIGINT) AS Idaho,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Nevada') AS BIGINT) AS Nevada,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Louisiana') AS BIGINT) AS Louisiana,
       CAST(sum(state_share) FILTER (WHERE user_state = 'New_Mexico') AS BIGINT) AS New_Mexico,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Maryland') AS BIGINT) AS Maryland,
       CAST(sum(state_share) FILTER (WHERE user_state = 'South_Carolina') AS BIGINT) AS South_Carolina,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Oregon') AS BIGINT) AS Oregon,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Connecticut') AS BIGINT) AS Connecticut,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Alaska') AS BIGINT) AS Alaska,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Iowa') AS BIGINT) AS Iowa,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Montana') AS BIGINT) AS Montana,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Rhode_Island') AS BIGINT) AS Rhode_Island,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Utah') AS BIGINT) AS Utah,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Arkansas') AS BIGINT) AS Arkansas,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Kansas') AS BIGINT) AS Kansas,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Nebraska') AS BIGINT) AS Nebraska,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Hawaii') AS BIGINT) AS Hawaii,
       CAST(sum(state_share) FILTER (WHERE user_state = 'North_Dakota') AS BIGINT) AS North_Dakota,
       CAST(sum(state_share) FILTER (WHERE user_state = 'New_Hampshire') AS BIGINT) AS New_Hampshire,
       CAST(sum(state_share) FILTER (WHERE user_state = 'Maine') AS BIGINT) AS Maine,
       CAST(sum(state_share) FILTER (WHERE user_state = 'South_Dakota') AS BIGINT) AS South_Dakota
FROM {{state_share}} AS s
GROUP BY campaign_id
