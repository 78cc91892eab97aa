"""Column expressions and global statistics used across the operators."""
