"""The retail model: source schemas, dimensions, the sales fact, the star, the nightly
refresh job, reports, audits and the star's single joins."""
