"""DataFrame transformations that are independent of where their input is stored.

Most are lazy. Those that reuse an intermediate result or need its size first materialize it in the scratch folder.
"""
