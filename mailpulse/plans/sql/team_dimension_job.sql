-- The team dimension job returns the team dimension.
SELECT * FROM {{team_dimension}} AS t
