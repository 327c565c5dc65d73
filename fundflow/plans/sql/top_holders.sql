SELECT * FROM ranked_holders WHERE holder_rank <= 10
