-- The normal equations, solved by eliminating one unknown after the other.
-- uses: feature_values
WITH RECURSIVE cells AS (
    SELECT id, brand_no, feature, x FROM feature_values WHERE NOT is_live
    UNION SELECT id, brand_no, unnest(['intercept', 'label']), unnest([1, relevance]) FROM feature_values WHERE NOT is_live
), equations AS (
    SELECT a.feature AS equation, b.feature AS term,
        fsum(a.x * b.x) + if(a.feature = b.feature AND a.feature <> 'intercept', 0.1, 0) AS factor
    FROM cells a JOIN cells b USING (id, brand_no)
    WHERE a.feature <> 'label'
    GROUP BY a.feature, b.feature
), unknowns AS (
    SELECT equation AS name, row_number() OVER (ORDER BY equation) - 1 AS step FROM equations GROUP BY equation
), eliminated AS (
    SELECT 0 AS step, * FROM equations
    UNION ALL
    SELECT own.step + 1, own.equation, own.term,
        if(own.equation = u.name, own.factor / corner.factor, own.factor - beside.factor * above.factor / corner.factor)
    FROM eliminated own
    JOIN unknowns u ON u.step = own.step
    JOIN eliminated corner ON corner.equation = u.name AND corner.term = u.name
    JOIN eliminated beside ON beside.equation = own.equation AND beside.term = u.name
    JOIN eliminated above ON above.equation = u.name AND above.term = own.term
)
SELECT equation AS feature, factor AS coefficient
FROM eliminated
WHERE term = 'label' AND step = (SELECT count(*) FROM unknowns)
