"""Tillstar: a Spark pipeline that loads raw bookshop sales files into a star schema warehouse."""
