"""The bookshop's business logic, implemented as DataFrame transformations."""
