-- uses apart: home_cases, foreign_cases
FROM home_cases UNION ALL FROM foreign_cases
