SELECT * FROM ball_by_ball WHERE lbw
