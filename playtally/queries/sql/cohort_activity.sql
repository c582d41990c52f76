-- uses: install_cohorts, active_days
SELECT u, cohort, ad, (ad - cohort)::INTEGER AS dd FROM install_cohorts JOIN active_days USING (u)
