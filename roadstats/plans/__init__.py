"""The crash analyses, their text reports and the jobs that run them."""
