"""Array helpers shared by several operators. They run on executors, one Arrow batch at a time."""
