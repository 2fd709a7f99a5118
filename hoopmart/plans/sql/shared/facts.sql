SELECT * FROM career_totals_regular_season
