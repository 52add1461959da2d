"""Jobs of the warehouse, each a DataFrame plan: normalisation, validation, the star
schema and its history, reports, engagement and timetable analytics."""
