"""Models trained on posts to classify cases that the static dictionaries do not cover."""
