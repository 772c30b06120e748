"""The job-offer models as DataFrame transformations, and the build that chains them."""
