"""Generic DataFrame transformations, independent of the bookshop domain."""
