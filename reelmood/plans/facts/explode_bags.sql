SELECT split, orientation, genre, trim(entity) AS entity FROM genre_mentions WHERE genre IS NOT NULL
