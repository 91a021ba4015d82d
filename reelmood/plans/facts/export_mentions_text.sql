SELECT split, orientation, review_id, mentions FROM annotated_reviews
