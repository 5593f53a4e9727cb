"""Help text for command-line options, keyed by job parameter or settings field name."""

OPTION_HELP = {
    # Paths
    "ratings_path": "the ratings: a file, folder or pattern",
    "movies_path": "the movie catalog: a file, folder or pattern",
    "events_path": "the feed of new, changed and withdrawn ratings",
    "changes_path": "the feed of catalog edits",
    "requests_path": "the feed of requests for recommendations",
    "upload_path": "the uploaded CSV files, or a table of their lines",
    "landing_path": "the folder in which rating files arrive",
    "data_dir": "the folder that holds the input tables as Parquet",
    "output_dir": "the folder in which each output gets a folder of its own",
    "store_dir": "the folder of the stored tables; give the same one to carry on",
    "model_dir": "the folder of the saved model's versions",
    "name": "the query to run",
    # Recommendations
    "k": "how many movies a list holds",
    "exclude_seen": "leave out the movies that a user rated in training",
    "liked_from": "the lowest test rating that counts as relevant",
    "selected_id": "the movie that content similarity is measured against",
    "n_candidates": "how many collaborative candidates each user gets",
    "cf_weight": "the weight of the scaled collaborative score",
    "content_weight": "the weight of the content score",
    "overlap_weight": "how much a movie's likeness to those already listed counts against it",
    "n_neighbours": "how many similar movies lend their factors to a new one",
    "n_segments": "how many audience segments to form",
    # Matrix factorization
    "rank": "how many factors each user and movie has",
    "iterations": "how often both sides are solved",
    "regularization": "the penalty on large factors, per rating",
    "nonnegative": "keep every factor at 0 or above",
    "implicit": "learn what users watch, instead of how they rate it",
    "seed": "the seed of the starting factors",
    "ranks": "the ranks to try",
    "regularizations": "the penalties to try",
    # Train/test split
    "split_by": "divide the ratings by a hash of their ids, at random, or into earlier and later",
    "train_percent": "the share of the ratings to learn from",
    "split_seed": "the seed of a hashed or random split",
    # Movie features
    "feature_set": "cut credits at white space (tokens, terms), also at '|' (words), or into whole names (credits)",
    "n_buckets": "how many buckets the features are hashed into",
    # Streaming
    "interval": "keep running, with a batch this often, such as '30 seconds'",
    "files_per_batch": "the most new files in one batch",
    "redelivery_horizon": "forget ids this long after reading them, such as '7 days'; later repeats count again",
    "stale_share": "solve an id again only once this share of its ratings has changed",
}
