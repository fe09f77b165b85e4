-- Every archive row with its default category.
SELECT zone, ts, path, country, status, count, sample_interval, est_requests, bytes,
       CASE WHEN starts_with(path, '/blog/') THEN 'blog'
         WHEN path IN ('/', '', '/index.html', '/sitemap.xml', '/sitemap.xml.gz', '/robots.txt',
                       '/favicon.ico', '/manifest.json', '/404.html', '/search.html')
           OR starts_with(path, '/assets/') OR starts_with(path, '/categories/')
           OR starts_with(path, '/tags/') OR starts_with(path, '/archive') OR starts_with(path, '/about')
         THEN 'site'
         ELSE 'spam' END AS category
FROM requests_hourly
