SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0
