"""Table jobs: bronze, silver and gold, and the analytics built on them."""
