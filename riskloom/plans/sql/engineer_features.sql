-- uses: applicants
SELECT app_id, credit_per_month, age_group FROM applicants WHERE side = 'reference'
