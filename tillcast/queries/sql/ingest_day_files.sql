SELECT * EXCLUDE (outcome) FROM day_records WHERE outcome = 'accepted'
