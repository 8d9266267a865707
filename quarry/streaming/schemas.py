"""Declared schemas of the streamed tables (file streams never infer)."""

CLICKS = ("click_id bigint, user_name string, category string, product string, channel string, "
          "ts timestamp, arrived_at timestamp")
PASSAGES = "line_id bigint, source string, line_no int, value string"
BANK_CALLS = ("call_id bigint, age int, job string, marital string, education string, "
              "has_default string, balance int, housing string, loan string, contact string, "
              "day int, month string, duration int, campaign int, pdays int, previous int, "
              "poutcome string, deposit string, called_at timestamp")
LISTINGS = ("listing_id bigint, location string, price double, bedrooms int, bathrooms int, "
            "size_sqft int, price_per_sqft double, status string, updated_at timestamp")
MARKET_POINTS = ("point_id bigint, region string, month timestamp, unemployment_rate double, "
                 "stock_index_price double, published_at timestamp")
