-- The chi-square statistic of each coded field.
-- uses: whole_samples AS samples, distances
SELECT *, 'chi_square' AS method, chi_square AS statistic
FROM distances
WHERE NOT is_numeric AND field != 'age_group'
