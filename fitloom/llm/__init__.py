"""Jobs that turn raw documents, pages, dialogues and embeddings into training data for language models.

Each module holds one job from end to end: general operators that take DataFrames, and a function of a session and a
data folder that applies them to a stored table. Nothing outside this package depends on it.
"""
