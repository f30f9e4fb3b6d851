SELECT DISTINCT kursus FROM training_feed
