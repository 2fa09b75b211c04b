"""Token ids stored in grammar-compressed files that allow random access."""
