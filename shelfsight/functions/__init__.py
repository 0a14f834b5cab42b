"""Column-expression builders: parsing, validation rules and stable hashing."""
